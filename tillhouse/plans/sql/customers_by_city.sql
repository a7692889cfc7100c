SELECT * EXCLUDE (outcome) FROM ${merged_customers} WHERE city = 'Varnmouth'
