SELECT DISTINCT * FROM ({kept_lines}) AS kept
