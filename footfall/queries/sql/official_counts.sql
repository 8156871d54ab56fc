-- uses: html_table_cells, state_codes
WITH cells AS (
    SELECT *, coalesce(try_cast(regexp_extract(replace(cell_text, ',', ''), '^[0-9]+') AS BIGINT), 0) AS n
    FROM html_table_cells
    WHERE page_id = (SELECT max(page_id) FROM report_pages WHERE url = 'https://reports.example/annual')
), areas AS (
    SELECT table_no, row_no, trim(regexp_extract(cell_text, '^[\pL, ]*')) AS area
    FROM cells
    WHERE col_no = 1 AND cell_text <> 'State/Area' AND area <> ''
), totals AS (
    SELECT row_no, area, sum(if(col_no = 2, n, 0))::BIGINT AS total_reported,
           sum(if(col_no = 5, n, 0))::BIGINT AS out_of_state
    FROM areas JOIN cells USING (table_no, row_no)
    WHERE table_no = 2
    GROUP BY ALL
), methods AS (
    SELECT row_no, area, sum(if(col_no BETWEEN 2 AND 4, n, 0))::BIGINT AS surgical_count,
           sum(if(col_no BETWEEN 5 AND 7, n, 0))::BIGINT AS medical_count,
           sum(if(col_no BETWEEN 8 AND 9, n, 0))::BIGINT AS other_count,
           sum(if(col_no = 10, n, 0))::BIGINT AS known
    FROM areas JOIN cells USING (table_no, row_no)
    WHERE table_no = 12
    GROUP BY ALL
)
SELECT area, state_fips, total_reported, out_of_state, surgical_count, medical_count, other_count,
       known - surgical_count - medical_count AS unexplained
FROM totals JOIN methods USING (area) LEFT JOIN state_codes ON state_name = area
