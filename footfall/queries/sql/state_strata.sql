-- uses: html_table_cells, state_codes
WITH matrix AS (
    SELECT * FROM html_table_cells
    WHERE table_no = 1
      AND page_id = (SELECT max(page_id) FROM report_pages WHERE url = 'https://reports.example/refusal')
), refusing AS (
    SELECT cell_text FROM matrix
    WHERE col_no = 1 AND row_no IN (SELECT row_no FROM matrix WHERE col_no IN (4, 5) AND cell_text <> '')
)
SELECT state_fips, (state_name IN (SELECT cell_text FROM refusing))::INTEGER AS may_refuse,
       CASE WHEN stance_score <= -6 THEN 'Very hostile'
            WHEN stance_score <= -4 THEN 'Hostile'
            WHEN stance_score <= -2 THEN 'Leaning hostile'
            WHEN stance_score <= 1 THEN 'Middle ground'
            WHEN stance_score <= 3 THEN 'Leaning supportive'
            WHEN stance_score <= 5 THEN 'Supportive'
            WHEN stance_score <= 6 THEN 'Very supportive' END AS stance_band,
       CASE WHEN stance_score <= -1 THEN 'Hostile' WHEN stance_score <= 6 THEN 'Supportive' END AS stance
FROM state_codes LEFT JOIN state_policies USING (state_name)
WHERE state_fips < '57'
