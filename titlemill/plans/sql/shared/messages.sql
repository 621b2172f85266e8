-- The feed without its repeated deliveries.
SELECT DISTINCT * FROM title_feed
