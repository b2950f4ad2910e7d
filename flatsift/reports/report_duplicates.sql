SELECT * FROM numbered_reposts WHERE cc > 1 ORDER BY calculated, cc
