SELECT * EXCLUDE yes_score FROM condition_answers
