SELECT unnest(['plain', 'gzip']) AS file_format,
       nullif(nullif(placekey, ''), 'NA') AS placekey,
       nullif(nullif(facility_name, ''), 'NA') AS facility_name,
       nullif(nullif(region_code, ''), 'NA') AS region_code,
       naics_code,
       nullif(nullif(provides_service, ''), 'NA') AS provides_service,
       nullif(nullif(offers_medication, ''), 'NA') AS offers_medication,
       nullif(nullif(offers_surgical, ''), 'NA') AS offers_surgical,
       nullif(nullif(notes, ''), 'NA') AS notes
FROM facilities
