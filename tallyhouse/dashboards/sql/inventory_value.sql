SELECT count(*) AS layers, round(coalesce(sum(value), 0), 2) AS total_value FROM stockable_layers
