SELECT *, (hires - prior_year_hires) / nullif(prior_year_hires, 0) AS growth
FROM (SELECT department_id, month::INTEGER AS month,
             count(*) FILTER (year = 2021 AND month(hired_at) = month) AS hires,
             count(*) FILTER (hired_at::DATE <= last_day(make_date(2021, month, 1)))
                 AS cumulative_hires,
             count(*) FILTER (year = 2020 AND month(hired_at) = month) AS prior_year_hires
      FROM (SELECT *, unnest(range(1, 13)) AS month FROM hires WHERE department_id IS NOT NULL)
      GROUP BY department_id, month)
