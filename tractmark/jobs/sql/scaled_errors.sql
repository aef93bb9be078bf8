SELECT *, 'truncated' AS error_scale, gc_diff_m AS y FROM build_exploration_comparison WHERE gc_diff_m <= 1000
UNION ALL SELECT *, 'log10', log10(gc_diff_m) FROM build_exploration_comparison WHERE gc_diff_m > 0
