-- uses: scoped_order_volume
SELECT * EXCLUDE (scope) FROM scoped_order_volume WHERE scope IS NULL
