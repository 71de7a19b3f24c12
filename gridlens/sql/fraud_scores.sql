-- uses: reading_scores
SELECT leitura_id, score_fraude, is_suspeita_fraude, nivel_suspeita
FROM reading_scores
