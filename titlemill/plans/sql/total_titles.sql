SELECT total_titles FROM headline
