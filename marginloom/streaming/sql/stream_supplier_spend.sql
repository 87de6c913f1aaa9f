-- uses: monthly_supplier_spend
SELECT * FROM monthly_supplier_spend
