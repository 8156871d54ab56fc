-- uses: html_table_cells, state_codes
WITH matrix AS (
    SELECT * FROM html_table_cells
    WHERE table_no = 1
      AND page_id = (SELECT max(page_id) FROM report_pages WHERE url = 'https://reports.example/refusal')
), marks AS (
    SELECT heading.cell_text AS state_name, mark.col_no
    FROM matrix heading JOIN matrix mark USING (row_no)
    WHERE heading.col_no = 1 AND mark.cell_text <> ''
)
SELECT state_fips,
       max(if(col_no = 2, 1, 0)) AS provider_a,
       max(if(col_no = 3, 1, 0)) AS institution_a,
       max(if(col_no = 4, 1, 0)) AS provider_b,
       max(if(col_no = 5, 1, 0)) AS pharmacist_b,
       max(if(col_no = 6, 1, 0)) AS institution_b,
       max(if(col_no = 7, 1, 0)) AS provider_c,
       max(if(col_no = 8, 1, 0)) AS institution_c
FROM state_codes LEFT JOIN marks USING (state_name)
WHERE state_fips < '57'
GROUP BY state_fips
