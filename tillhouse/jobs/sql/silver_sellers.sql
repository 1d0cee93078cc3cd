SELECT seller_id, seller_zip_code_prefix,
       array_to_string([upper(word[1]) || word[2:] FOR word IN string_split(lower(trim(seller_city, ' ')), ' ')], ' ')
           AS seller_city,
       upper(trim(seller_state, ' ')) AS seller_state
FROM raw_sellers
QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY line_no DESC) = 1
