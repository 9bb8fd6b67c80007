-- The customers that chains of shared e-mails, or names and postal codes, connect.
WITH RECURSIVE compared AS (
    SELECT
        customer_id,
        nullif(
            translate(
                trim(COLUMNS(['email', 'first_name', 'last_name', 'postal_code']), ' '),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                'abcdefghijklmnopqrstuvwxyz'
            ),
            ''
        )
    FROM star_customer
),
links (customer_id, linked_id) AS (
    SELECT a.customer_id, b.customer_id FROM compared AS a JOIN compared AS b USING (email)
    UNION
    SELECT a.customer_id, b.customer_id
    FROM compared AS a JOIN compared AS b USING (first_name, last_name, postal_code)
),
reached (customer_id, reached_id) AS (
    SELECT customer_id, customer_id FROM star_customer
    UNION
    SELECT reached.customer_id, linked_id FROM reached JOIN links ON reached_id = links.customer_id
),
people AS (
    SELECT customer_id, min(reached_id) AS person_id, count(*) AS group_size
    FROM reached
    GROUP BY customer_id
),
spending AS (
    SELECT person_id, coalesce(sum(sale_total_price), 0)::DECIMAL(24, 2) AS person_spent
    FROM people LEFT JOIN star_fact USING (customer_id)
    GROUP BY person_id
)
SELECT * FROM people JOIN spending USING (person_id)
