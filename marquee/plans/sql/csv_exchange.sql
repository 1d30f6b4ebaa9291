SELECT id, title, original_title, overview, tagline, homepage, original_language, status, release_date,
       budget, revenue, runtime, popularity, vote_average, vote_count,
       genres, keywords, production_companies, production_countries, spoken_languages
FROM movies
