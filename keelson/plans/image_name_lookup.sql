SELECT i.instance_id, i.current_image_id, m.name AS image_name
FROM instances i LEFT JOIN images m ON m.image_id = i.current_image_id
