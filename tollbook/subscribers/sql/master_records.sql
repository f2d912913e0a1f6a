-- Each phone's record of rank 1.
-- uses: ranked_subscribers
SELECT * FROM ranked_subscribers WHERE survivor_rank = 1
