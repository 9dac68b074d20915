SELECT * FROM plan_amounts WHERE value < 0
