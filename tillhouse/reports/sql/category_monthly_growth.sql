WITH per_month AS (
    SELECT category, date_trunc('month', purchased)::DATE AS purchase_month, count(*) AS units,
           coalesce(sum(price), 0) AS takings
    FROM categorised_lines
    WHERE purchased IS NOT NULL
    GROUP BY ALL
)
SELECT this.category, this.purchase_month, this.units, this.takings::DOUBLE AS revenue,
       revenue / nullif(sum(this.takings) OVER (PARTITION BY this.purchase_month), 0)::DOUBLE AS month_share,
       revenue / nullif(last_month.takings, 0)::DOUBLE - 1 AS growth_month,
       revenue / nullif(last_year.takings, 0)::DOUBLE - 1 AS growth_year
FROM per_month this
LEFT JOIN per_month last_month
    ON last_month.category = this.category AND last_month.purchase_month = this.purchase_month - INTERVAL 1 MONTH
LEFT JOIN per_month last_year
    ON last_year.category = this.category AND last_year.purchase_month = this.purchase_month - INTERVAL 1 YEAR
