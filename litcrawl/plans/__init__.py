"""Jobs taking (spark, folder of tables) and returning a DataFrame: extraction, reports, loads, text."""
