FROM box_plots WHERE plot IN ('geocoder', 'class', 'multiplicity')
