SELECT rank, pizza_name_id, units FROM $sku_volume_ranking WHERE rank <= 6
