"""The steps of a geocoder evaluation, each implemented as a DataFrame transformation."""
