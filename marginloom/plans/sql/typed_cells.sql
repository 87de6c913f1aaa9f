-- The archived cells, each also as stripped text and as a number.
SELECT *, regexp_replace(cell_value, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS stripped,
       CASE WHEN regexp_full_match(stripped, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN TRY_CAST(stripped AS DECIMAL(18,4)) END AS number
FROM sheet_cells
