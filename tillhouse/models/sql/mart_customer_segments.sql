SELECT * RENAME (top_category AS segment_label),
       if(total_revenue * count(total_revenue) OVER () > sum(total_revenue) OVER (),
          ' High-Value Category', ' Regular Category') AS category_tier
FROM $category_summary
