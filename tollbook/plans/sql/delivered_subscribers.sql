-- The staged subscriber files in the shape of raw_subscribers.
-- uses: stage_sources
SELECT *, NULL::DATE AS delivery_date FROM stage_sources
