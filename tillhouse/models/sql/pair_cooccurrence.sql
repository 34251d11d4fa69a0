SELECT * EXCLUDE (support) FROM $mart_basket_recommendations
