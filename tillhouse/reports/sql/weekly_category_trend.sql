WITH weeks AS (
    SELECT product_category, date_trunc('week', sale_date)::DATE AS week_start,
           sum(total_amount)::DECIMAL(28,2) AS revenue
    FROM $fact_sales
    WHERE product_category IS NOT NULL AND sale_date IS NOT NULL
    GROUP BY ALL
)
SELECT this.product_category, this.week_start, isoyear(this.week_start)::INT AS iso_year,
       week(this.week_start)::INT AS iso_week, this.revenue, last_week.revenue AS previous_week_revenue,
       last_year.revenue AS previous_year_revenue,
       round(((this.revenue - last_year.revenue) * 10000000)::HUGEINT
             // nullif(greatest(last_year.revenue, 0) * 100, 0)::HUGEINT * 0.001, 2)::DECIMAL(28,2) AS growth_percent
FROM weeks this
LEFT JOIN weeks last_week
    ON last_week.product_category = this.product_category AND last_week.week_start = this.week_start - 7
LEFT JOIN weeks last_year
    ON last_year.product_category = this.product_category AND last_year.week_start = this.week_start - 364
