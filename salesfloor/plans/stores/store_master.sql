SELECT mst_location_code AS store_number, chnl_desc, region_desc, district_desc
FROM staff_roster
WHERE mst_location_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY mst_location_code ORDER BY roster_row) = 1
