SELECT entry_id, rider_class, coalesce(m.category, rider_class) AS category
FROM riders LEFT JOIN category_maps m ON m.map_name = 'roster' AND m.label = rider_class
