SELECT kept.* FROM latest_order_copies WHERE len(offending) = 0
