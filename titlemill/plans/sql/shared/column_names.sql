-- The twelve raw columns in order.
SELECT unnest(range(1, 13))::INT AS position,
    unnest(['show_id', 'type', 'title', 'director', 'cast', 'country', 'DateAdded', 'release_year', 'rating',
        'duration', 'listed_in', 'description']) AS column_name
