-- Members with the fields they agreed to share, and their usual store.
WITH usual AS (
    SELECT customer_id, store_id AS usual_store_id
    FROM (SELECT DISTINCT * FROM sale WHERE store_id IS NOT NULL)
    GROUP BY customer_id, store_id
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, store_id) = 1
)
SELECT customer_id, customer_name,
       if(consent_phone = 'Y', customer_phone, NULL) AS customer_phone,
       if(consent_email = 'Y', customer_email, NULL) AS customer_email,
       if(consent_birthdate = 'Y', customer_birth_date, NULL) AS customer_birth_date,
       usual_store_id
FROM loyalty_member LEFT JOIN usual USING (customer_id)
WHERE 'Y' IN (consent_phone, consent_email, consent_birthdate)
