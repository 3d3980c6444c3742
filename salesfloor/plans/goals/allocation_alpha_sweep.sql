-- uses: blended_goals_by_alpha
SELECT a.alpha_pct, count(allocated_goal) AS n_rows,
       sqrt(avg(pow(gross_sales - allocated_goal, 2))) AS rmse_allocated,
       avg(abs(gross_sales - allocated_goal)) AS mae_allocated,
       sqrt(avg(pow(gross_sales - goal, 2))) AS rmse_assigned
FROM (SELECT unnest([0, 25, 50, 75, 100]) AS alpha_pct) a
LEFT JOIN blended_goals_by_alpha b ON b.alpha_pct = a.alpha_pct AND allocated_goal IS NOT NULL
    AND goal IS NOT NULL AND store_manager_goal > 0
GROUP BY a.alpha_pct
