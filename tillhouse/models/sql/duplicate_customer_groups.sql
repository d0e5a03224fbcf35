WITH RECURSIVE claims AS (
    SELECT DISTINCT customer_id, lower(trim(first_name, ' ')) AS first_name,
           lower(trim(last_name, ' ')) AS last_name, birth_date
    FROM {{conform_customers}}
    WHERE customer_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.customer_id AS here, b.customer_id AS there
    FROM claims AS a
    JOIN claims AS b USING (first_name, last_name, birth_date)
    WHERE first_name <> '' AND last_name <> '' AND birth_date <> DATE '1900-01-01'
), reachable(customer_id, other_id) AS (
    SELECT customer_id, customer_id FROM claims
    UNION
    SELECT customer_id, there FROM reachable JOIN links ON other_id = here
)
SELECT customer_id, min(other_id) AS group_id, count(*) AS group_size
FROM reachable
GROUP BY customer_id
