-- Each category's change in revenue against the year before, by volume, price and the rest.
WITH lines AS (
    SELECT
        year(full_date)::INTEGER AS year,
        {'category': category, 'brand': brand, 'name': name} AS line,
        sum(sale_total_price) AS revenue,
        sum(sale_quantity) FILTER (sale_total_price IS NOT NULL) AS units,
        (100 * sum(sale_total_price) FILTER (sale_quantity IS NOT NULL))::HUGEINT AS cents
    FROM star_fact JOIN star_product USING (product_id) JOIN star_date USING (date_id)
    GROUP BY 1, 2
),
paired AS (
    SELECT
        year,
        line,
        earlier.revenue AS earlier_revenue,
        later.revenue AS later_revenue,
        earlier.units > 0 AND later.units > 0 AS is_comparable,
        later.cents - earlier.cents AS changed_cents,
        (later.units - earlier.units) * earlier.cents AS scaled,
        sign(scaled) * ((2 * abs(scaled) + earlier.units) // (2 * nullif(earlier.units, 0)))
            AS volume
    FROM lines AS later
    FULL JOIN (SELECT * REPLACE (year + 1 AS year) FROM lines) AS earlier USING (year, line)
    WHERE year BETWEEN (SELECT min(year) + 1 FROM lines) AND (SELECT max(year) FROM lines)
)
SELECT
    year,
    line.category AS product_category,
    coalesce(sum(earlier_revenue), 0)::DECIMAL(24, 2) AS previous_revenue,
    coalesce(sum(later_revenue), 0)::DECIMAL(24, 2) AS revenue,
    (sum(if(is_comparable, volume, 0)) * 0.01)::DECIMAL(38, 2) AS volume_effect,
    (sum(if(is_comparable, changed_cents - volume, 0)) * 0.01)::DECIMAL(38, 2) AS price_effect,
    (revenue - previous_revenue - volume_effect - price_effect)::DECIMAL(38, 2) AS other_effect
FROM paired
GROUP BY year, line.category
