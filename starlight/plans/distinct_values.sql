SELECT DISTINCT visatype, i94visa FROM arrivals
