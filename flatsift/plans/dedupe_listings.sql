SELECT * EXCLUDE (calculated, cc) FROM numbered_reposts WHERE cc = 1
