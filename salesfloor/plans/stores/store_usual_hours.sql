-- uses: store_day_hours
WITH counted AS (
    SELECT *, count(opens) OVER (PARTITION BY store_number, opens) AS same_opens,
           count(closes) OVER (PARTITION BY store_number, closes) AS same_closes
    FROM store_day_hours
), commonest AS (
    SELECT store_number, first(opens ORDER BY same_opens DESC, opens) AS opens,
           first(closes ORDER BY same_closes DESC, closes) AS closes
    FROM counted
    GROUP BY store_number
)
SELECT store_number, CASE WHEN opens = 0 THEN 10 ELSE opens END AS open_hour,
       CASE WHEN closes = 0 THEN 20 ELSE closes END AS close_hour
FROM commonest
