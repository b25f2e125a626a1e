SELECT corte FROM score_cutoff WHERE _c0 = 0
