-- uses: dq_sales, dq_inventory, dq_supplier_counts, return_reason_counts
SELECT 'Sales_DQ' AS sheet, * FROM dq_sales
UNION ALL SELECT 'Inventory_DQ', * FROM dq_inventory
UNION ALL SELECT 'Supplier_Standardisation', *, NULL FROM dq_supplier_counts
UNION ALL SELECT 'Return_Reasons', *, NULL FROM return_reason_counts
