SELECT * EXCLUDE (line_no, arrived_at)
FROM cleaned_payments
