SELECT * EXCLUDE (_ord, outcome) FROM user_outcomes WHERE outcome = 'kept'
