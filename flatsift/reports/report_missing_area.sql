SELECT * FROM dedupe_listings WHERE coalesce(livingArea, 0) = 0
