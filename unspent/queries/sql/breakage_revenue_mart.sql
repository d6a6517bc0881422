-- uses: published_mart
SELECT * FROM published_mart
