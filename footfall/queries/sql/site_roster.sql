-- uses: state_codes
WITH sites AS (
    SELECT placekey, min(state_fips) AS state_fips, min(naics_code) AS naics_code,
           max(if(offers_medication LIKE '%Yes%', 1, 0)) AS medication_site,
           max(if(offers_surgical LIKE '%Yes%', 1, 0)) AS surgical_site
    FROM facilities JOIN state_codes ON postal = region_code
    WHERE placekey IS NOT NULL
      AND naics_code IN (621111, 621410, 622310)
      AND provides_service LIKE 'Provides%'
      AND coalesce(facility_name, '') NOT IN ('Quillon Annex', 'Marrowby''s Pavilion', 'Ostrel Health: West')
    GROUP BY ALL
)
SELECT placekey, state_fips, postal AS region_code, naics_code, medication_site, surgical_site
FROM sites JOIN state_codes USING (state_fips)
