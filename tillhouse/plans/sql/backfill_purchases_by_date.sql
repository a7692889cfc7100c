SELECT * FROM ${by_date_copy}
