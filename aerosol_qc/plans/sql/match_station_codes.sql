SELECT unique_code, position_name,
       (SELECT min(stationcode) FROM site_register
        WHERE statecode = unique_code AND name = position_name AND stationcode <> '') AS stationcode
FROM site_sheet
