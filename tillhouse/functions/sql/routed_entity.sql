CASE WHEN contains(lower($1), 'customer') THEN 'customers'
     WHEN contains(lower($1), 'product') THEN 'products'
     WHEN contains(lower($1), 'store') THEN 'stores'
     WHEN contains(lower($1), 'transaction') THEN 'transactions' END
