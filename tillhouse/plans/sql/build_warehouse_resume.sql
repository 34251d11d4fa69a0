SELECT *, if(stored_as = 'table', model IN ('dim_customers', 'dim_products'), NULL) AS reused FROM $build_warehouse
