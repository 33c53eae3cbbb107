SELECT m.image_id, m.name, CAST((SELECT count(*) FROM instances i WHERE i.current_image_id = m.image_id) AS BIGINT) AS instances
FROM images m
