-- uses: scoped_refund_lift
SELECT * EXCLUDE (scope) FROM scoped_refund_lift WHERE scope IS NULL
