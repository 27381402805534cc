-- The behaviour log as comma-separated lines, NULL written as an empty field.
SELECT seq, coalesce(CAST(user_id AS VARCHAR), '') || ',' || coalesce(CAST(item_id AS VARCHAR), '') || ','
            || coalesce(CAST(category_id AS VARCHAR), '') || ',' || coalesce(behavior, '') || ','
            || coalesce(CAST(ts AS VARCHAR), '') AS value
FROM user_behavior
