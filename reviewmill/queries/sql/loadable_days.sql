SELECT load_day FROM load_error_budget WHERE within_budget
