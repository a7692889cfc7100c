SELECT * FROM ${merged_purchases}
