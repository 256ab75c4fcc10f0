SELECT part_type, part_no FROM (SELECT DISTINCT * FROM material)
WHERE part_no IN (SELECT @strip(product_no) FROM salesorder UNION SELECT @strip(bom.part_no) FROM bom)
