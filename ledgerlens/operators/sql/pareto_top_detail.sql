SELECT * FROM ({pareto_ranking}) AS d WHERE ParetoSegment = 'Top 10%'
