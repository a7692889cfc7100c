SELECT * EXCLUDE (outcome) FROM ${merged_purchases} WHERE product_category = 'Gadgets'
