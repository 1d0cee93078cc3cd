SELECT customer_id, customer_zip_code_prefix,
       array_to_string([upper(word[1]) || word[2:] FOR word IN string_split(lower(trim(customer_city, ' ')), ' ')], ' ')
           AS customer_city,
       upper(trim(customer_state, ' ')) AS customer_state
FROM raw_customers
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY line_no DESC) = 1
