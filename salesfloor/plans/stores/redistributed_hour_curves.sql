-- uses: store_hour_curves, store_day_hours
-- Each new slot gets the part of every usual slot that it overlaps.
WITH lengths AS (
    SELECT store_number, usual_hours AS day_hours FROM store_hour_curves
    UNION
    SELECT store_number, closes - opens FROM store_day_hours
    WHERE business_date IS NOT NULL AND closes > opens
), slots AS (
    SELECT *, unnest(generate_series(1, day_hours))::INT AS open_slot FROM lengths
), shares AS (
    SELECT store_number, day_hours, s.open_slot,
           sum(c.slot_share / day_hours * greatest(0,
               least(s.open_slot * usual_hours, c.open_slot * day_hours)
               - greatest((s.open_slot - 1) * usual_hours, (c.open_slot - 1) * day_hours)))
               AS slot_share
    FROM slots s JOIN store_hour_curves c USING (store_number)
    GROUP BY ALL
)
SELECT *, sum(slot_share) OVER (PARTITION BY store_number, day_hours ORDER BY open_slot)
              AS cumulative_share
FROM shares
