SELECT api_url, array_to_string(list_filter(frame_colors, lambda x: x IS NOT NULL), ',') AS model_color
FROM details WHERE frame_colors IS NOT NULL
