SELECT * FROM ${by_category_copy}
