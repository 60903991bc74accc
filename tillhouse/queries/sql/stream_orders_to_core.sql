SELECT kept.* FROM first_landed_copies
