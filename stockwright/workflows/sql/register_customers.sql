WITH asked AS (
    SELECT DISTINCT seq, new_customer.* FROM requests
    WHERE action_name = 'execute' AND object_name = 'register_customer'
), checked AS (
    SELECT *, lower(rtrim(email, ' ')) AS email_key,
           coalesce(length(first_name) <= 255 AND length(last_name) <= 255 AND length(email) <= 255
                    AND length(address_line_1) <= 255 AND length(city) <= 255 AND length(country) <= 255
                    AND coalesce(length(postal_code), 0) <= 20, false) AS valid
    FROM asked
), judged AS (
    SELECT *, CASE WHEN NOT valid THEN 'invalid_field'
                   WHEN email_key IN (SELECT lower(rtrim(email, ' ')) FROM customers)
                     OR seq > min(seq) OVER (PARTITION BY email_key, valid) THEN 'duplicate_email'
                   ELSE 'registered' END AS outcome
    FROM checked
), numbered AS (
    SELECT *, if(outcome = 'registered', row_number() OVER (PARTITION BY outcome ORDER BY seq), NULL) AS n FROM judged
)
SELECT seq, outcome, email,
       n + (SELECT coalesce(max(id), 0) FROM customers) AS customer_id,
       n + (SELECT coalesce(max(id), 0) FROM addresses) AS address_id
FROM numbered
