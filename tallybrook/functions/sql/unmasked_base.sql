{{trim split_part(<argument>, '*', 1)}}
