-- A comma separates fields if an even number of quotes precedes it.
WITH texts AS (
    SELECT *, regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''), '\r?\n') AS parts
    FROM drop_files
), numbered AS (
    SELECT file_id, folder_name, file_name, arrived_at, unnest(parts) AS line_text,
           generate_subscripts(parts, 1)::INT AS line_nbr
    FROM texts
), marked AS (
    SELECT *, array_to_string(list_transform(string_split(line_text, '"'),
                  lambda part, i: if(i % 2 = 1, replace(part, ',', chr(10)), part)), '"') AS marked_text
    FROM numbered
    WHERE line_text <> ''
)
SELECT * EXCLUDE (marked_text),
       list_transform(string_split(marked_text, chr(10)),
           lambda f: if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)) AS fields,
       line_nbr = min(line_nbr) OVER (PARTITION BY file_id) AS is_header
FROM marked
