SELECT *, count(*) OVER series AS outfits, min(outfit_id) OVER series AS first_outfit_id
FROM $outfit_labels
WINDOW series AS (PARTITION BY alias, name, faction, server)
QUALIFY outfits > 1
